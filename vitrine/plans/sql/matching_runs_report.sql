-- Matching quality of every encoder run, by barcode-head and by fused vectors.
with rows as (
    select distinct on (backbone, batch_size, min_el, head, path) *,
        coalesce(embedding is not null and len(embedding) = 32 and list_bool_and(list_transform(embedding, lambda x: x is not null and isfinite(x))), false) as usable
    from run_vectors where min_el in (10, 50, 100)
),
vectors as (
    select backbone, batch_size, min_el, 'barcode' as method, path, split, barcoded_product_id, embedding from rows where head = 'barcode' and usable
    union all
    select b.backbone, b.batch_size, b.min_el, 'fused', b.path, b.split, b.barcoded_product_id, b.embedding || c.embedding || p.embedding
    from rows b join rows c using (backbone, batch_size, min_el, path) join rows p using (backbone, batch_size, min_el, path)
    where b.head = 'brand' and c.head = 'category' and p.head = 'product_line' and b.usable and c.usable and p.usable
),
pairs as (
    select q.backbone, q.batch_size, q.min_el, q.method, q.path, q.barcoded_product_id as label, g.barcoded_product_id as prediction, g.path as match_path,
        list_sum(list_transform(range(1, len(q.embedding) + 1),
            lambda i: (cast(q.embedding[i] as double) - cast(g.embedding[i] as double)) * (cast(q.embedding[i] as double) - cast(g.embedding[i] as double)))) as d2
    from vectors q join vectors g using (backbone, batch_size, min_el, method)
    where q.split = 'test' and g.split = 'train'
),
matched as (
    select * from pairs qualify row_number() over (partition by backbone, batch_size, min_el, method, path order by d2, match_path) = 1
),
sides as (
    select backbone, batch_size, min_el, method, label as class, 1 as support, 0 as predicted, cast(label = prediction as int) as tp from matched
    union all
    select backbone, batch_size, min_el, method, prediction, 0, 1, 0 from matched
),
classes as (
    select backbone, batch_size, min_el, method, class, sum(support) as support, sum(predicted) as predicted, sum(tp) as tp from sides group by all
),
scored as (
    select *, case when predicted = 0 then 0 else tp / predicted end as p, case when support = 0 then 0 else tp / support end as r,
        2 * tp / (support + predicted) as f
    from classes
)
select backbone, batch_size, min_el, method, cast(sum(support) as bigint) as queries, cast(sum(tp) as bigint) as correct, sum(tp) / sum(support) as accuracy,
    avg(p) as macro_precision, avg(r) as macro_recall, avg(f) as macro_f1,
    sum(p * support) / sum(support) as weighted_precision, sum(r * support) / sum(support) as weighted_recall, sum(f * support) / sum(support) as weighted_f1,
    count(*) as classes, count(*) filter (f <= 0.8) as weak_classes
from scored group by all
