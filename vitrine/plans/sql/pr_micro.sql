-- Pooled precision-recall point and average precision of each run.
with scored as (
    select score_id, algo, task, batch_size, min_el, path, label,
        list_max(probability) as confidence,
        cast(list_position(probability, list_max(probability)) - 1 as integer) as class_index
    from run_probabilities
    where probability is not null
),
vocab as (
    select distinct algo, task, batch_size, min_el, class_index, class_id from run_classes
),
pred as (
    select s.*, v.class_id as prediction, coalesce(v.class_id = s.label, false) as correct
    from scored s left join vocab v using (algo, task, batch_size, min_el, class_index)
),
sides as (
    select algo, task, batch_size, min_el, label as class, 1 as as_label,
        case when label = prediction then 1 else 0 end as hit
    from pred
    union all
    select algo, task, batch_size, min_el, prediction as class, 0 as as_label, 0 as hit
    from pred
    where prediction is not null
),
counts as (
    select algo, task, batch_size, min_el, class,
        cast(sum(hit) as bigint) as tp,
        cast(sum(1 - as_label) - sum(hit) as bigint) as fp,
        cast(sum(as_label) - sum(hit) as bigint) as fn,
        cast(sum(as_label) as bigint) as support
    from sides
    group by algo, task, batch_size, min_el, class
),
report as (
    select algo, task, batch_size, min_el, class, tp, fp, fn,
        case when tp + fp = 0 then 0.0 else cast(tp as double) / (tp + fp) end as precision,
        case when tp + fn = 0 then 0.0 else cast(tp as double) / (tp + fn) end as recall,
        case when 2 * tp + fp + fn = 0 then 0.0 else cast(2 * tp as double) / (2 * tp + fp + fn) end as f1,
        support
    from counts
),
totals as (
    select algo, task, batch_size, min_el, count(*) as n from pred group by algo, task, batch_size, min_el
),
ovr as (
    select c.algo, c.task, c.batch_size, c.min_el, c.class, c.tp, c.fp, c.fn,
        t.n - c.tp - c.fp - c.fn as tn, t.n
    from counts c join totals t using (algo, task, batch_size, min_el)
    where c.support > 0
),
pooled as (
    select algo, task, batch_size, min_el, sum(tp) as tp, sum(fp) as fp, sum(fn) as fn, max(n) as n, count(*) as c
    from ovr group by algo, task, batch_size, min_el
),
pr as (
    select algo, task, batch_size, min_el, tp, fn, n, c,
        case when tp + fp = 0 then 0.0 else cast(tp as double) / (tp + fp) end as precision,
        case when tp + fn = 0 then null else cast(tp as double) / (tp + fn) end as recall
    from pooled
)
select algo, task, batch_size, min_el, precision, recall,
    recall * precision + (1 - recall) * cast(tp + fn as double) / (n * c) as ap
from pr
