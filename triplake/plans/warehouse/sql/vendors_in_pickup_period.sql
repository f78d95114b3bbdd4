SELECT unnest(['plain', 'partitioned']) AS layout, vendorid
FROM (SELECT DISTINCT vendorid FROM (${two_years_of_trips})
      WHERE pickup::DATE BETWEEN DATE '2019-06-01' AND DATE '2019-06-30')
