-- Clean listings with links whose folder holds no stored file yet.
with latest as (
    select product_id, site_id, site_image_url from listings
    qualify row_number() over (partition by product_id order by exported_at desc) = 1
)
select product_id, site_id, site_image_url
from latest
where starts_with(site_image_url, '{http')
  and product_id not in (select product_id from image_files where content is not null)
