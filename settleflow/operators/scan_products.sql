SELECT * FROM product_stock
