SELECT * FROM inserted_admission
