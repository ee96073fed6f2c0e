-- Test predictions per top-probability bucket of each run.
with b as (
    select algo, task, batch_size, min_el, cast(round_even(cast(cast(list_max(probability) as float) * cast(10 as float) as double), 0) as integer) as bucket
    from run_probabilities where probability is not null
)
select algo, task, batch_size, min_el, bucket, greatest(0.0, bucket / 10.0 - 0.05) as lower, least(1.0, bucket / 10.0 + 0.05) as upper,
    count(*) as rows
from b group by algo, task, batch_size, min_el, bucket
