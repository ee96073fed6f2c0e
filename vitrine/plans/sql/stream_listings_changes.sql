-- Image URLs that differ between each export of a listing and the export before it.
with exports as (
    select distinct on (product_id, exported_at) product_id, exported_at, site_id,
        case when starts_with(site_image_url, '{http') then string_split(
            regexp_replace(substring(site_image_url, 2, length(site_image_url) - 2), ',(https?://)', chr(1) || '\1', 'g'), chr(1)) else [] end as pieces
    from listings
),
listed as (
    select product_id, exported_at, site_id,
        flatten(list_transform(pieces, lambda p:
            case when contains(p, '/') then
                list_transform(
                    list_filter(string_split(string_split(p, '/')[-1], ','), lambda n: n <> ''),
                    lambda n: regexp_extract(p, '^(.*)/', 1) || '/' || n)
            else [] end)) as urls
    from exports
),
paired as (
    select *, lag(exported_at) over w as previous_exported_at, coalesce(lag(urls) over w, []) as previous_urls
    from listed window w as (partition by product_id order by exported_at)
),
places as (
    select *, unnest(range(0, greatest(len(coalesce(urls, [])), len(previous_urls)))) as image_no from paired
    where previous_exported_at is not null
),
compared as (
    select *, previous_urls[image_no + 1] as previous_url, urls[image_no + 1] as url from places
)
select product_id, exported_at, cast(image_no as integer) as image_no, previous_exported_at,
    case when previous_url is null then 'added' when url is null then 'removed' else 'changed' end as change,
    previous_url, url, site_id
from compared where previous_url is distinct from url
