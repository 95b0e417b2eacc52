SELECT * REPLACE (
    (SELECT if(count(*) = 1, min(t.product_category_name), p.product_category_name)
     FROM product_category_name_translation t
     WHERE strip_accents(lower(trim(t.product_category_name)))
         = strip_accents(lower(trim(p.product_category_name)))) AS product_category_name
)
FROM products p
