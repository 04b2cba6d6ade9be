SELECT * FROM (VALUES
    ('stock_data_transf', 'stock_data', 'stockdata_trans', (SELECT count(*) FROM {{daily_stock_metrics}}), 7),
    ('TSR_annual', 'TSR', 'TSR_annual', (SELECT count(*) FROM {{annual_tsr}}), 7),
    ('volatility_annual', 'volatility', 'volatility_annual', (SELECT count(*) FROM {{annual_volatility}}), 3),
    ('dividend_data', 'dividend', 'dividend', (SELECT count(*) FROM {{dividend_fact}}), 3),
    ('company_data', 'company', 'company_data', (SELECT count(*) FROM {{company_dimension}}), 6),
    ('calendar_data', 'calendar', 'calendar', (SELECT count(*) FROM {{calendar_dimension}}), 10),
    ('sector_data', 'sector', 'sector', (SELECT count(*) FROM {{sector_dimension}}), 2),
    ('sector_subsector_comb_data', 'sector_subsector_comb', 'sector_subsector_comb',
     (SELECT count(*) FROM {{sector_bridge}}), 2),
    ('Sub_Sector_data', 'Sub_Sector', 'Sub_Sector', (SELECT count(*) FROM {{sub_sector_dimension}}), 2)
) AS published(table_name, view_name, folder, row_count, column_count)
