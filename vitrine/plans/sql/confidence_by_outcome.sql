-- Predictions per top-probability bucket and outcome of each run.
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
b as (
    select algo, task, batch_size, min_el, cast(round_even(cast(cast(confidence as float) * cast(10 as float) as double), 0) as integer) as bucket, correct
    from pred
)
select algo, task, batch_size, min_el, bucket, correct, count(*) as rows from b group by algo, task, batch_size, min_el, bucket, correct
