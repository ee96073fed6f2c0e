-- Brand, category and product-line vectors end to end, per backbone and path.
with head_rows as (
    select distinct on (vector_id) * from image_vectors where head in ('brand', 'category', 'product_line')
),
flagged as (
    select *, coalesce(embedding is not null and len(embedding) = 32 and list_bool_and(list_transform(embedding, lambda x: x is not null and isfinite(x))), false) as ok from head_rows
),
per_head as (
    select backbone, path, head, min(embedding) as lo, max(embedding) as hi, count_if(not ok) as bad
    from flagged group by backbone, path, head
),
per_path as (
    select backbone, path, max(split) as split, max(barcoded_product_id) as barcoded_product_id
    from flagged group by backbone, path
),
fused as (
    select p.backbone, p.path, p.split, p.barcoded_product_id,
        list_concat(list_concat(b.lo, c.lo), l.lo) as embedding
    from per_path p
    join per_head b on b.backbone = p.backbone and b.path = p.path and b.head = 'brand' and b.lo = b.hi and b.bad = 0
    join per_head c on c.backbone = p.backbone and c.path = p.path and c.head = 'category' and c.lo = c.hi and c.bad = 0
    join per_head l on l.backbone = p.backbone and l.path = p.path and l.head = 'product_line' and l.lo = l.hi and l.bad = 0
)
select backbone, path, split, barcoded_product_id, embedding from fused
