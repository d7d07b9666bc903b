-- The share of customers who buy if a price is at most a multiple of the rival's at some place.
select * from (
    values (1, 1, 0.80e0, 0.88e0), (2, 1, 0.85, 0.84), (3, 1, 0.90, 0.80), (4, 1, 0.925, 0.73), (5, 1, 0.95, 0.65),
        (6, 1, 0.96, 0.60), (7, 1, 0.97, 0.50), (8, 1, 0.98, 0.45), (9, 1, 0.99, 0.40), (10, 1, 1, 0.30),
        (11, 2, 1, 0.05), (12, 3, 1, 0.01)
) rules(rule_no, place, multiple, rate)
