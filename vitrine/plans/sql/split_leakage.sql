-- Test accuracy of each run, apart for products and barcodes seen in training and for new ones.
with scored as (
    select *, cast(list_position(probability, list_max(probability)) - 1 as integer) as class_index
    from run_probabilities where probability is not null
),
vocab as (
    select distinct algo, task, batch_size, min_el, class_index, class_id from run_classes
),
judged as (
    select s.algo, s.task, s.batch_size, s.min_el, s.path, coalesce(v.class_id = s.label, false) as correct
    from scored s left join vocab v using (algo, task, batch_size, min_el, class_index)
),
products as (select distinct string_split(path, '/')[1] as product from image_vectors where split = 'train'),
barcodes as (select distinct barcoded_product_id from image_vectors where split = 'train'),
known as (select distinct path from image_vectors where barcoded_product_id in (select barcoded_product_id from barcodes)),
tagged as (
    select *, case when string_split(path, '/')[1] in (select product from products) then 'product'
        when path in (select path from known) then 'barcode' else 'new' end as seen
    from judged
)
select algo, task, batch_size, min_el, seen, count(*) as images, count(*) filter (correct) as correct,
    count(*) filter (correct) / count(*) as accuracy
from tagged group by all
