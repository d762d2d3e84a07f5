-- uses: report_sizes, rfp_active_months
WITH numbers AS (
    SELECT utility, string_agg(attr_month, ',' ORDER BY attr_month) AS month_numbers
    FROM (SELECT DISTINCT utility, attr_month FROM calendar_profile) GROUP BY ALL
), ends AS (
    SELECT utility, rfp_name, string_agg(attr, ',' ORDER BY attr) AS month_ends FROM rfp_active_months GROUP BY ALL
)
SELECT utility, rfp_name, unnest([1, 2, 3, 4, 5]) AS sheet_no,
       unnest(['Acct_Data', '867 Data', 'cal_summary', 'tab_summary', 'ts_data']) AS sheet_name, report_path,
       unnest([
           'AccountNumber,RFP_Name,Acct Status,Description,Reason',
           'AccountNumber,FromDate,ToDate,ProjectedUsage,LDC,MeterNumber,RateClass,Remark,RFP_Name,Broker',
           concat_ws(',', 'RFP_Name,AccountNumber', month_numbers),
           concat_ws(',', 'RFP_Name,AccountNumber', month_ends),
           'RFP_Name,AccountNumber,attr,attr_days_sum,month_days,prorated_use'
       ]) AS header,
       unnest([status_rows, read_rows, cal_rows, tab_rows, ts_rows]) AS data_rows
FROM report_sizes LEFT JOIN numbers USING (utility) LEFT JOIN ends USING (utility, rfp_name)
WHERE decision = 'publish'
