SELECT measure,
       row_number() OVER (
           PARTITION BY measure ORDER BY sum(amount) DESC NULLS LAST, country NULLS FIRST)::INT
           AS position,
       country, sum(amount)::BIGINT AS total
FROM damage_chain
UNPIVOT INCLUDE NULLS (amount FOR measure IN (
    total_deaths, total_missing, total_injuries, total_houses_destroyed, total_houses_damaged))
WHERE year BETWEEN 1900 AND 1999
GROUP BY measure, country
QUALIFY position <= 5
