-- Macro ROC area: class curves interpolated on the shared FPR grid, averaged, integrated.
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
curves as (
    select algo, task, batch_size, min_el, class,
        case when fp + tn = 0 then null else cast(fp as double) / (fp + tn) end as f,
        cast(tp as double) / (tp + fn) as t
    from ovr
),
runs as (
    select algo, task, batch_size, min_el, count(*) as c, count_if(f is null) as undefined from curves group by algo, task, batch_size, min_el
),
grid as (
    select distinct algo, task, batch_size, min_el, x from (
        select algo, task, batch_size, min_el, f as x from curves where f is not null
        union all select algo, task, batch_size, min_el, 0.0 from runs
        union all select algo, task, batch_size, min_el, 1.0 from runs
    )
),
interpolated as (
    select g.algo, g.task, g.batch_size, g.min_el, g.x, c.class,
        case
            when g.x = c.f then greatest(c.t, case when c.f = 0 then c.t else 0 end, case when c.f = 1 then 1.0 else c.t end)
            when g.x < c.f then c.t * g.x / c.f
            else c.t + (1 - c.t) * (g.x - c.f) / (1 - c.f)
        end as y
    from grid g join curves c using (algo, task, batch_size, min_el)
),
mean_curve as (
    select algo, task, batch_size, min_el, x, avg(y) as y from interpolated group by algo, task, batch_size, min_el, x
),
segments as (
    select algo, task, batch_size, min_el, x, y,
        lead(x) over (partition by algo, task, batch_size, min_el order by x) as x2,
        lead(y) over (partition by algo, task, batch_size, min_el order by x) as y2
    from mean_curve
)
select r.algo, r.task, r.batch_size, r.min_el,
    cast((select count(*) from mean_curve m where m.algo = r.algo and m.task = r.task
        and m.batch_size = r.batch_size and m.min_el = r.min_el) as integer) as grid_points,
    case when r.undefined > 0 then null else (
        select sum((s.x2 - s.x) * (s.y + s.y2) / 2) from segments s
        where s.algo = r.algo and s.task = r.task and s.batch_size = r.batch_size and s.min_el = r.min_el
          and s.x2 is not null) end as auc
from runs r
