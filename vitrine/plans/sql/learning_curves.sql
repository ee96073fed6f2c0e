-- Long-form loss and accuracy curves of each training run.
with logs as (
    select distinct * from train_history
)
select algo, task, batch_size, min_el, epoch, metric, value from (
    select algo, task, batch_size, min_el, epoch, 'loss' as metric, loss as value from logs
    union all select algo, task, batch_size, min_el, epoch, 'val_loss', val_loss from logs
    union all select algo, task, batch_size, min_el, epoch, 'acc', acc from logs
    union all select algo, task, batch_size, min_el, epoch, 'val_acc', val_acc from logs
) where value is not null
