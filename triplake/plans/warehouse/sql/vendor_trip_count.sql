SELECT unnest(['partitioned', 'clustered']) AS layout, trips
FROM (SELECT count(*) AS trips FROM (${two_years_of_trips})
      WHERE vendorid = 1 AND pickup::DATE BETWEEN DATE '2019-06-01' AND DATE '2020-12-31')
