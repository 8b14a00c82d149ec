-- Each file's header, and where it has the learner's names.
-- uses: log_lines
SELECT file_id, fields AS header, list_transform(
    ['Time', 'Number_of_Bumps', 'Number_of_Doors_Detected', 'Distance_to_Wall', 'Right_IR_Reading',
     'Odometer_X_mm', 'Odometer_Y_mm', 'Odometer_Heading_degrees'],
    lambda name: list_position(fields, name)) AS places
FROM log_lines WHERE position = 0
