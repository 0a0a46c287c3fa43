SELECT model_name, forecast_model_fqn, training_timestamp, model_status, training_rows,
       training_start_date, training_end_date, trainings
FROM (
  SELECT *, count(*) OVER (PARTITION BY model_name) AS trainings,
         row_number() OVER (PARTITION BY model_name
                            ORDER BY training_timestamp DESC, forecast_model_fqn DESC,
                                     model_status DESC, training_rows DESC,
                                     training_start_date DESC, training_end_date DESC) AS rn
  FROM forecast_training
) WHERE rn = 1
