SELECT case_id, CAST(violent_arrests AS BIGINT) AS violent_arrests,
       CAST(focus_arrests AS BIGINT) AS focus_arrests
FROM arrests_per_case
