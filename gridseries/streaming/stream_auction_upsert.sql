-- The current result of every block of the six services.
SELECT * FROM $auction_blocks WHERE service IN ('DCL', 'DCH', 'DML', 'DMH', 'DRL', 'DRH')
