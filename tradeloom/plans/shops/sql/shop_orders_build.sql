WITH files AS (
    SELECT DISTINCT shop, file_name FROM shop_orders
), kept AS (
    SELECT * FROM shop_orders s
    WHERE NOT contains(file_name, '$') AND ends_with(file_name, '.csv')
      AND order_number IS DISTINCT FROM 'order_number'
      AND NOT EXISTS (
          SELECT 1 FROM files f WHERE f.shop = s.shop AND f.file_name <> s.file_name
                                  AND f.file_name = regexp_replace(s.file_name, '-[^-]*$', '.csv'))
), typed AS (
    SELECT row_id, CAST(<<iso_minute: COLUMNS('_at$')>> AS DATE), <<thousands: COLUMNS('_(amt|qty)$')>>,
           coalesce(COLUMNS(lambda name: NOT regexp_matches(name, '_(id|ts|at|amt|qty)$')), '')
    FROM kept
)
SELECT row_id, shop, order_number, order_status, cancel_reason, return_status, tracking_number, shipping_option,
       handover, ship_by_at, shipment_arranged_at, created_at, paid_at, payment_method, parent_sku, product_name,
       sku, variation, list_price_amt, deal_price_amt, ordered_qty, returned_qty, buyer_paid_amt, discount_amt,
       seller_discount_amt, platform_discount_amt, product_weight, order_items_qty, total_weight, warehouse_name,
       seller_voucher_amt, coin_cashback_amt, platform_voucher_amt, bundle_deal, bundle_platform_amt,
       bundle_seller_amt, coin_offset_amt, card_discount_amt, buyer_shipping_amt, shipping_rebate_amt,
       return_shipping_amt, payment_amt, shipping_estimate_amt, buyer_note, seller_note, buyer_username,
       recipient_name, phone, shipping_address, city, province, completed_at
FROM typed
