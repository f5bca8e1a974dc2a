-- Loyalty tiers as given.
SELECT id, name, bonus_percent, min_payment_threshold FROM rank_tiers
