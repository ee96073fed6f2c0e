-- Clean listings unusable for the image jobs, with the first reason that applies.
with latest as (
    select * from listings
    qualify row_number() over (partition by product_id order by exported_at desc) = 1
),
trimmed as (
    select product_id, site_image_url,
        regexp_replace(brand_id, '^\s+|\s+$', '', 'g') as b_t,
        regexp_replace(category_id, '^\s+|\s+$', '', 'g') as c_t,
        regexp_replace(product_line_id, '^\s+|\s+$', '', 'g') as p_t,
        regexp_replace(barcoded_product_id, '^\s+|\s+$', '', 'g') as g_t
    from latest
),
ids as (
    select product_id, site_image_url,
        case when regexp_full_match(b_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(b_t, '^([0-9]+)', 1) as bigint) end as brand_id,
        case when regexp_full_match(c_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(c_t, '^([0-9]+)', 1) as bigint) end as category_id,
        case when regexp_full_match(p_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(p_t, '^([0-9]+)', 1) as bigint) end as product_line_id,
        case when regexp_full_match(g_t, '[0-9]+(\.0)?') then try_cast(regexp_extract(g_t, '^([0-9]+)', 1) as bigint) end as barcoded_product_id
    from trimmed
),
judged as (
    select product_id, site_image_url,
        case
            when site_image_url is null then 'no_image_url'
            when site_image_url = '{}' then 'empty_image_list'
            when not starts_with(site_image_url, '{http') then 'malformed_image_url'
            when brand_id is null or category_id is null or product_line_id is null or barcoded_product_id is null
                then 'missing_label'
        end as reason
    from ids
)
select product_id, reason, site_image_url from judged where reason is not null
