-- Image id and class text of the brand head's train split.
select distinct path as id, cast(label as varchar) as label
from image_vectors where head = 'brand' and split = 'train'
