-- The image store: one current file per path, the latest fetch wins.
select path, product_id, image_no, site_id, http_status, content, fetched_at,
    coalesce(octet_length(content) > 0, false) as has_content
from image_files
qualify row_number() over (partition by path order by fetched_at desc) = 1
