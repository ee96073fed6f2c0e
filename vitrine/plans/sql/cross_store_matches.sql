-- The listing of another store with the most alike image, for every listing with usable vectors.
with latest as (
    select * from listings
    qualify row_number() over (partition by product_id order by exported_at desc) = 1
),
stores as (
    select product_id, site_id,
        case when regexp_full_match(regexp_replace(barcoded_product_id, '^\s+|\s+$', '', 'g'), '[0-9]+(\.0)?')
            then try_cast(regexp_extract(regexp_replace(barcoded_product_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) as bigint) end as barcode
    from latest
    where site_id is not null
),
images as (
    select v.backbone, s.product_id, s.site_id, s.barcode, v.embedding
    from (select distinct on (vector_id) * from image_vectors) v
    join stores s on s.product_id = try_cast(string_split(v.path, '/')[1] as bigint)
    where v.head = 'barcode' and v.embedding is not null and len(v.embedding) = 32
        and list_bool_and(list_transform(v.embedding, lambda x: x is not null and isfinite(x)))
),
pairs as (
    select a.backbone, a.product_id, b.product_id as match_product_id, b.site_id as match_site_id, a.barcode = b.barcode as same_barcode,
        list_sum(list_transform(range(1, 33),
            lambda i: (cast(a.embedding[i] as double) - cast(b.embedding[i] as double))
                 * (cast(a.embedding[i] as double) - cast(b.embedding[i] as double)))) as d2
    from images a join images b on a.backbone = b.backbone and a.site_id <> b.site_id
)
select backbone, product_id, match_product_id, match_site_id, sqrt(d2) as distance, same_barcode from pairs
qualify row_number() over (partition by backbone, product_id order by d2, match_product_id) = 1
