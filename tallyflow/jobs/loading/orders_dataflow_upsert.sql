SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, year(o_orderdate)::INT AS order_year,
       CASE WHEN o_orderdate >= DATE '1999-01-01' AND o_orderstatus <> 'F' THEN 2 ELSE 1 END AS extract_no
FROM orders
WHERE o_orderdate IS NULL OR o_orderdate < DATE '2000-01-01' OR o_orderstatus <> 'F'
