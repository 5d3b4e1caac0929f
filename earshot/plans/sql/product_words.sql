-- Each catalog product with the words of its name.
SELECT
    product_name,
    product_category,
    regexp_extract_all(lower(replace(product_name, '’', '''')), '[\p{L}\p{N}'']+') AS name_words,
    len(name_words) AS span,
    array_to_string(name_words, ' ') AS spelling
FROM products
