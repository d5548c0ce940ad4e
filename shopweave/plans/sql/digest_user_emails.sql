SELECT id, sha256(email) AS email_digest FROM shop_users
