-- Alert severities from least to most severe.
['Unknown', 'Minor', 'Moderate', 'Severe', 'Extreme']
