-- Labelled points, label first, then the feature.
SELECT line_no, label, x FROM points
