SELECT unnest(['external', 'plain', 'partitioned', 'clustered']) AS layout, *
FROM (SELECT strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS row_count,
             count(DISTINCT pickup::DATE) AS pickup_days, sum(total_amount)::DOUBLE AS total_amount
      FROM (${two_years_of_trips})
      GROUP BY 1)
