WITH ${buyers}
SELECT order_id AS orden_id, cliente, shipping_method AS transportadora, status AS estado_envio,
       tracking_number AS guia
FROM shop_shipment JOIN order_buyers USING (order_id)
WHERE status <> 'DELIVERED'
