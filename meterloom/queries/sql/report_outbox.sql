-- uses: publish_decision
SELECT utility, rfp_name, utility || '--' || rfp_name AS subject, rfp_name AS body, report_path AS attachment_path
FROM publish_decision WHERE decision = 'publish'
