-- Each run date with its ISO text, folder key and number of symbols.
SELECT run_date, strftime(run_date, '%Y-%m-%d'), 'prediction_' || strftime(run_date, '%Y%m%d'),
       count(DISTINCT symbol)
FROM predictions GROUP BY run_date
