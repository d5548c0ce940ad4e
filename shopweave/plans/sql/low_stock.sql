SELECT name, brand, stock FROM shop_product WHERE stock < 25
