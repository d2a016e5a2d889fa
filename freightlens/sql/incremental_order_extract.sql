-- ERP lines created on or after the cursor date.
SELECT * FROM erp_order_extract WHERE erdat >= DATE '2026-04-01'
