SELECT product_id, product_category_name,
       (SELECT t.product_category_name_english
        FROM product_category_name_translation t
        WHERE t.product_category_name = p.product_category_name) AS product_category_name_english,
       p.* EXCLUDE (product_id, product_category_name)
FROM products p
