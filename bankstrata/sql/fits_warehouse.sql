(length(customer_id) > 50 OR length(customer_name) > 255 OR length(email) > 255
    OR length(phone) > 30 OR length(city) > 100 OR length(risk_rating) > 20) IS NOT TRUE
