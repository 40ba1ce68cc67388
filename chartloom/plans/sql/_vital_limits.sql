SELECT *
FROM (
    VALUES ('8480-6', 40, 300), ('8462-4', 20, 200), ('8867-4', 20, 250), ('9279-1', 5, 80),
           ('39156-5', NULL, NULL), ('29463-7', NULL, NULL)
) AS signs (code, low, high)
