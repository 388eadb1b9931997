-- Dashboard panels per site; only Vacuum uses a log scale.
SELECT * FROM (VALUES
  ('apo', 'ln2', 'ln2'),
  ('apo', 'Camera', 'CamFwd'), ('apo', 'Camera', 'CamMid'), ('apo', 'Camera', 'CamAft'),
  ('apo', 'Camera', 'DetA'), ('apo', 'Camera', 'DetB'), ('apo', 'Camera', 'DetC'),
  ('apo', 'Camera', 'Coll'),
  ('apo', 'ColdPlate', 'CPMid'), ('apo', 'ColdPlate', 'CPHang'), ('apo', 'ColdPlate', 'CPCorner'),
  ('apo', 'ColdPlate', 'VPH'), ('apo', 'ColdPlate', 'Tent'), ('apo', 'ColdPlate', 'RadE'),
  ('apo', 'Vacuum', 'TPG'), ('apo', 'Vacuum', 'MKS'), ('apo', 'Vacuum', 'MKS_CC'),
  ('lco', 'ln2', 'ln2'),
  ('lco', 'Cam', 'CamFwd'), ('lco', 'Cam', 'CamMid'), ('lco', 'Cam', 'CamAft'), ('lco', 'Cam', 'DetT'),
  ('lco', 'Vacuum', 'TPG'), ('lco', 'Vacuum', 'MKS'), ('lco', 'Vacuum', 'MKS_CC'),
  ('lco', 'ColdPlate', 'CPMid'), ('lco', 'ColdPlate', 'CPHang'), ('lco', 'ColdPlate', 'CPCorner')
) AS t(obs, panel, quantity)
