-- Micro, macro and support-weighted precision, recall and F1 of every saved run.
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
)
select algo, task, batch_size, min_el,
    case when sum(tp) + sum(fp) = 0 then 0.0 else cast(sum(tp) as double) / (sum(tp) + sum(fp)) end as micro_precision,
    case when sum(tp) + sum(fn) = 0 then 0.0 else cast(sum(tp) as double) / (sum(tp) + sum(fn)) end as micro_recall,
    case when 2 * sum(tp) + sum(fp) + sum(fn) = 0 then 0.0
        else cast(2 * sum(tp) as double) / (2 * sum(tp) + sum(fp) + sum(fn)) end as micro_f1,
    avg(precision) as macro_precision,
    avg(recall) as macro_recall,
    avg(f1) as macro_f1,
    case when sum(support) = 0 then 0.0 else sum(precision * support) / sum(support) end as weighted_precision,
    case when sum(support) = 0 then 0.0 else sum(recall * support) / sum(support) end as weighted_recall,
    case when sum(support) = 0 then 0.0 else sum(f1 * support) / sum(support) end as weighted_f1
from report group by algo, task, batch_size, min_el
