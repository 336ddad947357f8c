SELECT row_id, t.shop, exported_ts, file_name, t.order_number, t.order_status, t.created_at, t.paid_at,
       t.completed_at, t.sku, t.product_name, t.ordered_qty, t.returned_qty, t.deal_price_amt, t.discount_amt,
       t.buyer_paid_amt, t.city, t.province, t.ordered_qty - t.returned_qty AS net_qty
FROM <<shop_orders_build>> t JOIN shop_orders raw USING (row_id)
WHERE raw.order_number IS NOT NULL
QUALIFY rank() OVER (PARTITION BY t.shop, t.order_number ORDER BY exported_ts DESC, file_name DESC) = 1
