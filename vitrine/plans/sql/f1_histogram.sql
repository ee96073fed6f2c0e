-- Classes of each run per F1 rounded to a tenth.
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
bucketed as (
    select algo, task, batch_size, min_el, cast(
        (f1 >= 0.05)::int + (f1 > 0.15)::int + (f1 > 0.25)::int + (f1 > 0.35)::int + (f1 >= 0.45)::int
        + (f1 >= 0.55)::int + (f1 >= 0.65)::int + (f1 >= 0.75)::int + (f1 > 0.85)::int + (f1 > 0.95)::int
        as integer) as bucket
    from report
)
select algo, task, batch_size, min_el, bucket,
    case when bucket = 10 then '100' else cast(bucket * 10 as varchar) || '-' || cast(bucket * 10 + 9 as varchar) end as bucket_label,
    count(*) as classes
from bucketed group by algo, task, batch_size, min_el, bucket
