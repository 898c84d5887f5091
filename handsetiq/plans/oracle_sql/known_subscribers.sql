SELECT r.imsi AS IMSI, r.brand, r.model, s.brand AS stored_brand, s.model AS stored_model
FROM subscriber_months r JOIN stored_profiles s ON s.imsi = r.imsi
WHERE r.month = '201501'
