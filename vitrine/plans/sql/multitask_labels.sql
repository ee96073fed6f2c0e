-- Prefixed brand, category and product-line labels per train image.
with per_head as (
    select path, head, min(label) as lo, max(label) as hi
    from image_vectors
    where split = 'train' and head in ('brand', 'category', 'product_line')
    group by path, head
)
select path as id, [
    'b' || cast(max(case when head = 'brand' then lo end) as varchar),
    'c' || cast(max(case when head = 'category' then lo end) as varchar),
    'p' || cast(max(case when head = 'product_line' then lo end) as varchar)] as label
from per_head
group by path
having count(*) = 3 and count_if(lo = hi) = 3
