-- ERP lines renamed and typed as orders.
SELECT vbeln AS order_id, kunnr AS customer_id, lifnr AS supplier_id, werks AS warehouse_id, matnr AS product_id,
       trunc(kwmeng)::BIGINT AS quantity_ordered, COALESCE(trunc(lmeng)::BIGINT, 0) AS quantity_shipped,
       netpr::DOUBLE AS unit_price, waers AS currency, erdat AS order_date, edatu AS requested_delivery
FROM erp_order_extract
