SELECT 'products' AS table_name, count(*)::BIGINT AS row_count FROM products
UNION ALL SELECT 'product_sales', count(*)::BIGINT FROM product_sales
UNION ALL SELECT 'sellers', count(*)::BIGINT FROM sellers
