-- uses: rfp_completeness
SELECT utility, rfp_name, not_back,
       output_folder || '/Q2_2024/' || rfp_name || if(not_back > 0, ' - (' || not_back || ')', '') || '.xlsx'
           AS report_path
FROM rfp_completeness JOIN utility_profiles USING (utility)
