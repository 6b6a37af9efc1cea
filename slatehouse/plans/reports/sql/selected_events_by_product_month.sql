-- Events with the verb 'selected' per month and product, once per combination of matches.
SELECT strftime(time_stamp, '%Y-%m') AS year_month, product_name, count(*) AS selected_events
FROM (SELECT * FROM fact_events WHERE verb = 'selected')
LEFT JOIN dim_product ON product_name = product
LEFT JOIN dim_verb USING (verb)
GROUP BY ALL
