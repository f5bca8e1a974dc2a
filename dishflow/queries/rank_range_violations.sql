-- Loyalty tiers with a negative bonus percent or payment threshold.
SELECT id, 'bonus_percent' AS rule, bonus_percent AS value FROM rank_tiers WHERE bonus_percent < 0
UNION ALL
SELECT id, 'min_payment_threshold' AS rule, min_payment_threshold AS value FROM rank_tiers WHERE min_payment_threshold < 0
