-- Loyalty accounts as given.
SELECT id, order_user_id FROM loyalty_users
