SELECT * FROM dim_product_load
