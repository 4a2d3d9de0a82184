-- The outside forecast in force per series, source and target day.
SELECT series_id, source, target_date,
       CASE WHEN isnan(y_pred) THEN NULL ELSE y_pred END AS y_pred,
       issued_at, submission_id
FROM forecast_submissions
QUALIFY row_number() OVER (PARTITION BY series_id, source, target_date ORDER BY issued_at DESC, submission_id DESC) = 1
