SELECT reported_at::DATE AS report_date, count(*) AS records, count(faults) AS faulty_records,
       (sum(total_deaths) FILTER (faults IS NULL))::BIGINT AS total_deaths,
       max(max_water_height) FILTER (faults IS NULL) AS max_height
FROM cleaned_records
WHERE source = 'records'
GROUP BY report_date
