-- One model's predictions at thresholds 10, 50 and 100.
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
)
select min_el, path, label, prediction from pred
where algo = 'effnet_b5' and task = 'brand' and batch_size = 32 and min_el in (10, 50, 100)
