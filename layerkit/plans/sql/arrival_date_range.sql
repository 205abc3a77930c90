-- Smallest and largest raw arrival and departure day numbers; NaN sorts above every number.
SELECT min(arrdate) AS min_arrdate, max(arrdate) AS max_arrdate,
       min(depdate) AS min_depdate, max(depdate) AS max_depdate
FROM arrivals
