-- Per head, the distinct training classes numbered in text order.
with vocab as (
    select head, cast(row_number() over (partition by head order by cast(class_id as varchar)) - 1 as integer) as class_index,
        class_id, cast(count(*) over (partition by head) as integer) as classes
    from (select distinct head, label as class_id from image_vectors where split = 'train')
)
select head, class_index, class_id, classes from vocab
