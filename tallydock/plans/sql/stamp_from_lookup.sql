-- Every order with its customer's name and nation.
SELECT o_orderkey, o_custkey, c_name AS derived_cif, n_name AS actual_site_id, c_custkey IS NOT NULL AS matched
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
