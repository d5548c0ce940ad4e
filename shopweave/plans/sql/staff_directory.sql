SELECT name, last_name, email, role FROM shop_users WHERE role IN ('ADMIN', 'MANAGER')
