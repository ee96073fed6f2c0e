-- Brand, category and product-line one-hot blocks end to end, per image.
with vocab as (
    select head, cast(row_number() over (partition by head order by cast(class_id as varchar)) - 1 as integer) as class_index,
        class_id, cast(count(*) over (partition by head) as integer) as classes
    from (select distinct head, label as class_id from image_vectors where split = 'train')
),
rows as (
    select distinct on (vector_id) * from image_vectors
),
heads as (
    select * from rows where head in ('brand', 'category', 'product_line')
),
per_path as (
    select path, max(split) as split from heads group by path
),
per_head as (
    select path, head, min(label) as lo, max(label) as hi from heads group by path, head
),
coded as (
    select h.path, h.head, v.class_index, v.classes,
        cast(list_transform(range(v.classes), lambda i: case when i = v.class_index then 1 else 0 end) as integer[]) as block
    from per_head h join vocab v on v.head = h.head and v.class_id = h.lo
    where h.lo = h.hi
)
select p.path, p.split,
    list_concat(list_concat(b.block, c.block), l.block) as target,
    [0, b.classes, b.classes + c.classes] as offsets
from per_path p
join coded b on b.path = p.path and b.head = 'brand'
join coded c on c.path = p.path and c.head = 'category'
join coded l on l.path = p.path and l.head = 'product_line'
