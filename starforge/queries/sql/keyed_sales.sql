-- Order lines with their product version and the dimensions in which they find no member.
SELECT s.*, v.product_from,
       concat_ws(', ',
           IF(s.user_id IN (SELECT user_id FROM dim_customer_load), NULL, 'customer'),
           IF(s.seller_id IN (SELECT user_id FROM dim_seller_load), NULL, 'seller'),
           IF(s.address_id IN (SELECT address_id FROM dim_geography_load), NULL, 'geography'),
           IF(v.product_id IS NULL, 'product', NULL)) AS unresolved
FROM clean_sales s
LEFT JOIN version_key_ranges v
    ON v.product_id = s.product_id AND date_key BETWEEN first_key AND last_key
