SELECT imsi AS IMSI, net, sex, age, brand, model FROM stored_profiles
WHERE imsi NOT IN (SELECT imsi FROM subscriber_months)
