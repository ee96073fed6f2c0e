-- Clean catalog: latest export per listing, id text read as integers, listings with image links.
with latest as (
    select * from listings
    qualify row_number() over (partition by product_id order by exported_at desc) = 1
),
trimmed as (
    select *,
        regexp_replace(brand_id, '^\s+|\s+$', '', 'g') as b_t,
        regexp_replace(category_id, '^\s+|\s+$', '', 'g') as c_t,
        regexp_replace(product_line_id, '^\s+|\s+$', '', 'g') as p_t,
        regexp_replace(barcoded_product_id, '^\s+|\s+$', '', 'g') as g_t
    from latest
)
select
    product_id,
    product_name,
    last_sale,
    site_id,
    site_type_id,
    case when regexp_full_match(b_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(b_t, '^([0-9]+)', 1) as bigint) end as brand_id,
    case when regexp_full_match(c_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(c_t, '^([0-9]+)', 1) as bigint) end as category_id,
    case when regexp_full_match(p_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(p_t, '^([0-9]+)', 1) as bigint) end as product_line_id,
    site_product_url,
    site_image_url,
    case when regexp_full_match(g_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(g_t, '^([0-9]+)', 1) as bigint) end as barcoded_product_id,
    barcoded_product_name
from trimmed
where starts_with(site_image_url, '{http')
