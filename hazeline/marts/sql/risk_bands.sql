-- Each risk label with its order and the scores it lies above and reaches up to.
SELECT * FROM (VALUES
    ('Low', 1, -1, 25), ('Moderate', 2, 25, 50), ('High', 3, 50, 75), ('Severe', 4, 75, 100)
) AS bands(risk_label, label_order, above, up_to)
