SELECT 'stock_data_fact' AS table_name, 'Facts' AS folder, count(*) AS row_count,
       count(close_price) AS control_count, sum(close_price) AS control_total
FROM {{stock_fact}}
UNION ALL
SELECT 'dividend_data_fact', 'Facts', count(*), count(dividend_amount), sum(dividend_amount) FROM {{dividend_fact}}
UNION ALL
SELECT 'annual_volatility_fact', 'Facts', count(*), count(annual_volatility), sum(annual_volatility)
FROM {{annual_volatility}}
UNION ALL
SELECT 'annual_tsr_fact', 'Facts', count(*), count(return_value), sum(return_value) FROM {{annual_tsr}}
UNION ALL
SELECT 'Sector_dimension', 'Dimensions', count(*), count(sector_id), sum(sector_id) FROM {{sector_dimension}}
UNION ALL
SELECT 'Sub_Sector_dimension', 'Dimensions', count(*), count(sub_sector_id), sum(sub_sector_id)
FROM {{sub_sector_dimension}}
UNION ALL
SELECT 'Sector_Sub_Sector_ID_Combination_dimension', 'Dimensions', count(*), count(sub_sector_id), sum(sub_sector_id)
FROM {{sector_bridge}}
UNION ALL
SELECT 'basic_company_data_transformed_dimension', 'Dimensions', count(*), count(sector_id), sum(sector_id)
FROM {{company_dimension}}
UNION ALL
SELECT 'calendar_dimension', 'Dimensions', count(*), count(day_of_year), sum(day_of_year) FROM {{calendar_dimension}}
