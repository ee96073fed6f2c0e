-- One row per image URL of each clean listing with links, numbered from 0.
with latest as (
    select product_id, site_id, site_image_url from listings
    qualify row_number() over (partition by product_id order by exported_at desc) = 1
),
linked as (
    select product_id, site_id,
        string_split(
            regexp_replace(substring(site_image_url, 2, length(site_image_url) - 2), ',(https?://)', chr(1) || '\1', 'g'),
            chr(1)
        ) as pieces
    from latest
    where starts_with(site_image_url, '{http')
),
listed as (
    select product_id, site_id,
        flatten(list_transform(pieces, lambda p:
            case when contains(p, '/') then
                list_transform(
                    list_filter(string_split(string_split(p, '/')[-1], ','), lambda n: n <> ''),
                    lambda n: regexp_extract(p, '^(.*)/', 1) || '/' || n)
            else [] end)) as urls
    from linked
)
select product_id, cast(unnest(generate_series(0, len(urls) - 1)) as integer) as image_no, unnest(urls) as url, site_id
from listed
