-- Exact nearest training image of each test image on barcode-head vectors.
with rows as (
    select distinct on (vector_id) * from image_vectors
),
usable as (
    select * from rows where embedding is not null and len(embedding) = 32 and list_bool_and(list_transform(embedding, lambda x: x is not null and isfinite(x)))
),
barcode_rows as (
    select * from usable where head = 'barcode'
),
q as (
    select backbone, path, barcoded_product_id as label, embedding from barcode_rows where split = 'test'
),
g as (
    select backbone, path, barcoded_product_id, embedding from barcode_rows where split = 'train'
),
pairs as (
    select q.backbone, q.path, q.label, g.barcoded_product_id as prediction, g.path as match_path,
        list_sum(list_transform(range(1, len(q.embedding) + 1),
            lambda i: (cast(q.embedding[i] as double) - cast(g.embedding[i] as double))
                 * (cast(q.embedding[i] as double) - cast(g.embedding[i] as double)))) as d2
    from q join g on q.backbone = g.backbone
)
select backbone, path, label, prediction, match_path, sqrt(d2) as distance from pairs
qualify row_number() over (partition by backbone, path order by d2, match_path) = 1
